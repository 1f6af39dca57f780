"""DataFrame transformations that turn search hits and credits into graph edges and chord layouts."""
