"""Build a trie of conversation prefixes and measure the savings from prefix sharing."""
