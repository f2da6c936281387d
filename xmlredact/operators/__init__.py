"""DataFrame operators: nested masking and booking reports."""
