"""Statistical models of taxa and collections, for imputation, outlier detection and clustering."""
