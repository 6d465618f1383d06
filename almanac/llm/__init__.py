"""Operations for preparing text corpora: cleaning, de-duplication, mixing, tokens and formats."""
