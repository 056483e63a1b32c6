"""Toxicity scoring with weak supervision.

Lexicon and regex labelling functions vote on every document (`voters`). A generative model
estimates their accuracy from their agreement (`label_model`), and its posteriors train the linear
classifier used for scoring (`classifier`). Ground-truth labels are optional; they add lexicons for
languages that the built-in ones do not cover (`mining`), and anchor the label model.
"""
