"""Classifiers trained on partitioned sparse rows."""
