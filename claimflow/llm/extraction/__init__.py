"""Extract the main text of web pages using line-block text density."""
