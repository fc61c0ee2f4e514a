"""Storage layer: scratch space, tables updated in whole batches, and file exports."""
