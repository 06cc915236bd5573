"""Learners, fitted models and model validation.

A learner is an immutable set of hyperparameters with a ``fit(train, features, label)`` method.
Fitting returns a model whose ``score(df)`` adds a ``prediction`` column, plus ``probability`` for
classifiers. Features must be non-null scalar numeric columns.
"""
