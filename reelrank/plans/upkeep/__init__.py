"""Table maintenance and dataset splits for training."""
