"""Model training and validation.

Cost is driven by the number of passes over the training data. Logistic models are therefore fitted with Newton's
method, which converges in a few passes, and each pass updates all of a job's folds and penalties together.
"""
