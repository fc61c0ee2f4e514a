"""Readers for capture text, binary captures, saved JSON, flow reports and message topics."""
