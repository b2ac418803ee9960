"""Structured Streaming jobs. None sets a watermark: payment changes must be processed however late they arrive."""
