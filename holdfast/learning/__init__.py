"""Tree classifiers: model representation, scoring, training and hyperparameter tuning."""
