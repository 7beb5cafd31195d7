"""Text processing for review bodies: sentence splitting, tokenisation, term extraction, tf-idf and document vectors."""
