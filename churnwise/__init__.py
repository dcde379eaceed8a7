"""Subscriber-retention analytics on Spark."""
