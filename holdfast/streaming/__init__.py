"""Structured Streaming jobs over scoring requests and the prediction log.

No job uses a watermark, so late data is never dropped. Each job can be stopped at any point and
restarted on the same output directory without losing or duplicating rows.
"""
