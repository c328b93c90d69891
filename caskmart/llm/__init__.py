"""Operations for preparing text corpora: filtering, deduplication, scanning, encoding and scoring."""
