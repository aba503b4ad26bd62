"""Models trained on the feeds: data repair, forecasting, name matching, segmentation, topics and outlier detection."""
