"""Readers and loaders that turn raw tables and files into typed rows."""
