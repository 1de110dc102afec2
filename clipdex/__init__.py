"""Build, maintain and search inverted indexes of detected objects and words with Spark."""
