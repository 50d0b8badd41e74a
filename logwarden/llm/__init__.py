"""Training-data preparation over document, page, conversation and vector tables."""
