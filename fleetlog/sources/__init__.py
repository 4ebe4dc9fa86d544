"""Readers that flatten exported documents and text files into tables."""
