"""Statistical models of ratings, customers and branches, fitted on aggregated facts."""
