"""Feature preparation, MLlib classifiers and portable scoring."""
