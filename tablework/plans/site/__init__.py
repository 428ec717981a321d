"""Markdown articles, images and alt text."""
