"""Queries on the topic's retained messages: payload contents, validation and delivery patterns."""
