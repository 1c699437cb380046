"""Models trained and applied on Spark: wide-and-deep and linear regression, and factorization."""
