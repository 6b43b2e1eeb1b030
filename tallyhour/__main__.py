from tallyhour.cli import main

raise SystemExit(main())
