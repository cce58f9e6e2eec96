"""Table readers with size guards, configuration loaders (last line wins) and header-CSV intake."""
