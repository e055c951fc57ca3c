"""A client for hosted language models, and models trained on the tables with Spark."""
