"""Warehouse reports for analysts and the dashboard."""
