"""Table input and output, file streams, formatted text lines and concurrent delivery."""
