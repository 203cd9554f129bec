"""DataFrame operators: relational helpers, graph analytics, text search, trees and models."""
