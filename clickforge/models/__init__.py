"""Model training and cross-validation built on MLlib."""
