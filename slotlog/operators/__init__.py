"""DataFrame-to-DataFrame operators over clean log lines and the event tables derived from them."""
