"""Spatial operations in SQL text."""

from quadrille.sql.functions import register_functions
from quadrille.sql.statements import Pairing, register_pairs, spatial_sql

__all__ = ["Pairing", "register_functions", "register_pairs", "spatial_sql"]
