"""Storage layer: dataset layout, partition overwrites and reads."""

from daybook.store.dataset import DailyDataset, Dataset
from daybook.store.layout import Store

__all__ = ["DailyDataset", "Dataset", "Store"]
