"""Runnable jobs taking a Spark session and the folder of department tables."""
