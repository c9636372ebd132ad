"""DataFrame transformations for data warehousing, generic over key and attribute columns."""
