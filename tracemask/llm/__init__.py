"""Operations for preparing language-model training text: language labels,
near-copy removal, benchmark decontamination, secret scans, tokenization and
the like. Nothing else in the library depends on this subpackage."""
