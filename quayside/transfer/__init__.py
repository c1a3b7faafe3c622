"""Distributed listing, copying and comparison of directory trees."""
