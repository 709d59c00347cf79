"""Readers of the raw order-feed tables and the offline topic replay."""
