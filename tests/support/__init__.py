"""Unoptimized reference implementations and test data builders."""
