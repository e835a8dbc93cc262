"""Reconcile insurance carriers' status files with a CRM's policy table using Spark."""

__version__ = "0.1.0"
