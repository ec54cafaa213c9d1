"""DataFrame -> DataFrame logic over the library's tables."""
