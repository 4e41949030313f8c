"""Training, cross-validation and tuning of the two classifiers, built on MLlib."""
