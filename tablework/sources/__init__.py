"""Readers and writers: datasets, delimited text, CSV folders, file trees and stored tables."""
