"""Interfaces, clients and offline stubs for the translator and the fake-news model."""
