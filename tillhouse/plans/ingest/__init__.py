"""Point-of-sale ingestion: discover and read landing files, and clean and validate the feed."""
