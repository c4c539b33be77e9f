"""Data lake maintenance: inventory, storage audits and migration between layouts."""
