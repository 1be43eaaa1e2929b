"""Transforms over typed tables: ordering, reshaping, crosswalks, reconciling,
aggregation and region matching."""
