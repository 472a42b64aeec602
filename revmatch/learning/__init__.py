"""Spark ML models trained on the feeds: payment failure risk and user segmentation."""
