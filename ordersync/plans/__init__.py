"""The food and grocery presets and the sync jobs assembled from the operators."""
