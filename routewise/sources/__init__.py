"""Readers, writers and layout upgrades for the operational tables."""
