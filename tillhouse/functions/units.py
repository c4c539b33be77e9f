"""Byte units: decimal for reports, binary for file sizes."""

MB = 10**6
GB = 10**9
MIB = 2**20
