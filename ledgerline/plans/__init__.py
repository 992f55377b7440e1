"""Warehouse layers and reports assembled from the operators."""
