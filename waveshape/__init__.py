"""waveshape: learn and redraw heartbeat waveform shapes with Spark.

Frames of 32 samples are tapered with a symmetric Hann window, scaled to
unit length, matched to the nearest centre of a k-means codebook and redrawn
as that centre times the frame's own gain.  Every step is a DataFrame
transformation, so the same code serves batch jobs and Structured Streaming.
"""

WIDTH = 32
HALF = WIDTH // 2
HOP = 16
DEFAULT_K = 300
DEFAULT_MAX_ITER = 20
DEFAULT_CODEBOOK = "ecg32-v1"

__all__ = ["WIDTH", "HALF", "HOP", "DEFAULT_K", "DEFAULT_MAX_ITER", "DEFAULT_CODEBOOK"]
