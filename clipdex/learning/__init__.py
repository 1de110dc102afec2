"""Models trained on detections, human reviews and notes."""
