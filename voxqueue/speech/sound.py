"""From recorded bytes to features of short frames.

A frame is described by the shape of its spectrum on a scale of equal steps in
pitch. There, a speaker with a longer or shorter vocal tract shifts all
resonances by the same number of steps, so features are computed for several
shifts, and the one that fits a model best is used.
"""

from __future__ import annotations

from functools import cache

import numpy as np

RATE_HZ = 16000
FRAME, STEP, POINTS = 400, 160, 1024
HEADER = 44
"""Bytes before the samples of a 16-bit mono WAV."""

BANDS, CEPSTRA = 40, 16
LOWEST_HZ, HIGHEST_HZ = 120.0, 5500.0
SHIFTS = np.linspace(-0.28, 0.28, 15)
"""Shifts of the spectrum, as logarithms of a factor in frequency."""
FLOOR = np.log(1e-4)
"""Levels further below the loudest frame are all the same."""


def samples(content: bytes) -> np.ndarray:
    """Samples of a 16-bit mono WAV; a recording cut off inside the header or without samples is an error."""
    if len(content) < HEADER + 2 or content[:4] != b"RIFF":
        raise ValueError("not a recording")
    body = content[HEADER:]
    return np.frombuffer(body[:len(body) // 2 * 2], "<i2").astype(np.float32)


@cache
def _filters() -> np.ndarray:
    """Triangular bands of equal width in log frequency, for every shift."""
    hz = np.fft.rfftfreq(POINTS, 1 / RATE_HZ)
    place = np.log(np.maximum(hz, 1))
    step = (np.log(HIGHEST_HZ) - np.log(LOWEST_HZ)) / (BANDS + 1)
    centres = np.log(LOWEST_HZ) + step * np.arange(1, BANDS + 1)
    # Low bands are narrower than the distance of two points; they take in their neighbours.
    width = np.maximum(step, np.diff(hz[:2]) / np.exp(centres))
    filters = np.maximum(0, 1 - np.abs(place[None, None] - (centres[None] + SHIFTS[:, None])[..., None]) / width[None, :, None])
    return (filters / np.maximum(filters.sum(axis=2, keepdims=True), 1e-9)).astype(np.float32)


@cache
def _window() -> np.ndarray:
    return np.hanning(FRAME).astype(np.float32)


@cache
def _cosines() -> np.ndarray:
    k = np.arange(CEPSTRA)[:, None]
    return (np.cos(np.pi * k * (np.arange(BANDS) + 0.5) / BANDS) * np.sqrt(2 / BANDS)).astype(np.float32)


def features(sound: np.ndarray) -> np.ndarray:
    """An array of (shift, frame, feature); shorter sounds are padded to one frame."""
    if len(sound) < FRAME:
        sound = np.concatenate([sound, np.zeros(FRAME - len(sound), sound.dtype)])
    frames = np.lib.stride_tricks.sliding_window_view(sound, FRAME)[::STEP] * _window()
    power = np.abs(np.fft.rfft(frames, POINTS)).astype(np.float32) ** 2
    bands = (power @ _filters().reshape(-1, power.shape[1]).T).reshape(len(power), len(SHIFTS), BANDS)
    levels = np.log(bands.swapaxes(0, 1) + 1e-3)
    loudest = levels.max(axis=(1, 2), keepdims=True)
    return np.maximum(levels - loudest, FLOOR) @ _cosines().T
