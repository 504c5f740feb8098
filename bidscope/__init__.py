"""Batch and streaming analytics for ad-bidding logs on Spark."""
