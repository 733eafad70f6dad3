"""Column expressions shared by the operators and plans."""

from reelscope.functions.means import MEAN_TYPE, RATING_TYPE, exact_mean
from reelscope.functions.labels import split_labels

__all__ = ["MEAN_TYPE", "RATING_TYPE", "exact_mean", "split_labels"]
