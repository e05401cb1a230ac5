"""Spatial analytics on Spark DataFrames: vector layers, rasters, tagged records and map exports."""

from geoloom.functions.geometry import register

__all__ = ["register"]
