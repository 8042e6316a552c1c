"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from civicpulse.sources.store import stored

__all__ = ["stored"]
