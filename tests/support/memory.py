"""Helpers for building large geometries and measuring peak memory usage."""

import struct
import tracemalloc

import numpy as np


def disc(x, y, radius, num_vertices=2000):
    """Return a WKB polygon approximating a circle centred on (x, y)."""
    ring = complex(x, y) + radius * np.exp(
        2j * np.pi * np.arange(num_vertices) / num_vertices
    )
    return (
        struct.pack("<BIII", 1, 3, 1, num_vertices + 1)
        + np.append(ring, ring[0]).tobytes()
    )


def measure_peak_memory(func):
    """Call ``func`` and return its result and its peak Python and NumPy memory usage in bytes."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
