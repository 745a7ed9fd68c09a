"""Daily report sections, request handling and delivery."""
