"""Spark jobs that land, clean, join and analyse a national company registry."""

from firmlake.session import build_session
from firmlake.sources.lake import Lake, Location

__all__ = ["Lake", "Location", "build_session"]
