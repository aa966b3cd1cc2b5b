"""Readers: file collections, annotations, images and tables."""
