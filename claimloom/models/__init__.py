"""Models that consume the features, trained with MLlib and scored with column expressions."""
