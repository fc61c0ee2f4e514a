"""Models for classifying traffic as attack or normal, and for clustering hosts by behaviour."""
