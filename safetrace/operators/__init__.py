"""Generic DataFrame operators: ranking, profiling, chunking, embedding, vectors and graphs."""
